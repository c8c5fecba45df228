SELECT
    dia,
    laudos,
    100 * successes / laudos AS taxa_sucesso_pct,
    100 * sum(successes) OVER week / sum(laudos) OVER week AS taxa_7_dias_pct,
    confianca_media,
    NOT coalesce(taxa_sucesso_pct > 95 AND round(confianca_media, 12) > 0.85, false)
        AS abaixo_da_meta
FROM (
    SELECT
        make_timestamp(epoch_us(dt_processamento))::DATE AS dia,
        count(*) AS laudos,
        count(*) FILTER (processamento_sucesso) AS successes,
        avg(confianca_media) AS confianca_media
    FROM lifted_results
    GROUP BY ALL
)
WINDOW week AS (ORDER BY dia RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
