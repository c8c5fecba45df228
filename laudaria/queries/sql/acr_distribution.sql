SELECT
    acr,
    count(*) AS quantidade,
    (count(*) * 20000 + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100 AS percentual
FROM lifted_results
WHERE processamento_sucesso
GROUP BY acr
