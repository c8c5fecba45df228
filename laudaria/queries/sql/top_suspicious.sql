SELECT
    row_number() OVER (
        ORDER BY birads DESC, dt_processamento DESC, cd_atendimento, acr NULLS LAST, num_achados
    )::INTEGER AS posicao,
    cd_atendimento, birads, acr, num_achados, dt_processamento
FROM lifted_results
WHERE birads IN ('4', '5')
QUALIFY posicao <= 20
