SELECT
    ['Sem achados', '1 achado', '2-3 achados', '2-3 achados', '4+ achados'][
        least(num_achados, 4) + 1] AS categoria_achados,
    count(*) AS quantidade,
    (count(*) * 20000 + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100 AS percentual
FROM lifted_results
WHERE processamento_sucesso
GROUP BY categoria_achados
