SELECT
    cd_procedimento,
    count(*) AS laudos,
    count(DISTINCT cd_atendimento) AS atendimentos,
    count(*) FILTER (birads = '0') AS incompletos,
    count(*) FILTER (birads IN ('4', '5')) AS suspeitos,
    count(*) FILTER (acr IN ('C', 'D')) AS densas,
    (quantile_disc(delay, 0.5) FILTER (delay >= 0))::INTEGER AS dias_p50,
    (quantile_disc(delay, 0.95) FILTER (delay >= 0))::INTEGER AS dias_p95
FROM (
    SELECT *, make_timestamp(epoch_us(dt_processamento))::DATE - dt_procedimento_realizado AS delay
    FROM lifted_results
    WHERE processamento_sucesso
)
GROUP BY cd_procedimento
