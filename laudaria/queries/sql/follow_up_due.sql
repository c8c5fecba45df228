SELECT *, (dt_procedimento_realizado + to_months(meses))::DATE AS dt_retorno
FROM (
    SELECT
        cd_atendimento,
        CASE
            WHEN birads IN ('0', '4', '5') THEN 0
            WHEN birads = '3' THEN 6
            WHEN birads IN ('1', '2') THEN if(
                (document -> 'categorias_diagnosticas_conclusao_laudo'
                    ->> '$.detalhamento.categoria_1_2_seguimento_meses') = '24', 24, 12)
        END AS meses,
        birads,
        dt_procedimento_realizado
    FROM (
        SELECT * REPLACE (
            if(epoch(dt_procedimento_realizado) <= epoch(dt_processamento), dt_procedimento_realizado, NULL)
            AS dt_procedimento_realizado)
        FROM lifted_results
    )
    WHERE processamento_sucesso
    QUALIFY row_number() OVER (
        PARTITION BY cd_atendimento
        ORDER BY dt_processamento DESC, meses, birads, dt_procedimento_realizado) = 1
)
WHERE meses IS NOT NULL AND (dt_retorno IS NULL OR dt_retorno <= DATE '2025-12-31')
