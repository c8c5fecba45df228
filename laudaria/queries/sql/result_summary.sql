SELECT
    cd_atendimento, processamento_sucesso AS sucesso, birads, acr, num_achados,
    CASE WHEN processamento_sucesso THEN tempo_processamento_s END AS tempo_s
FROM lifted_results
