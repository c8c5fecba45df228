SELECT
    count(*) AS total_laudos,
    count(*) FILTER (processamento_sucesso) AS sucessos,
    (sucessos * 20000 + total_laudos) // nullif(2 * total_laudos, 0) / 100 AS taxa_sucesso_pct,
    count(DISTINCT birads) AS birads_distintos,
    count(DISTINCT acr) AS acr_distintos
FROM lifted_results
