WITH answers AS (
    SELECT *
    FROM judged_calls
    WHERE sucesso
    QUALIFY row_number() OVER (
        PARTITION BY cd_atendimento, modelo ORDER BY dt_chamada, id_chamada) = 1
)
SELECT
    a.modelo AS modelo_a,
    b.modelo AS modelo_b,
    a.birads AS birads_a,
    b.birads AS birads_b,
    count(*) AS atendimentos,
    count(*) FILTER (a.acr = b.acr) AS mesmo_acr
FROM answers AS a
JOIN answers AS b ON a.cd_atendimento = b.cd_atendimento AND a.modelo < b.modelo
GROUP BY ALL
