SELECT
    secao,
    rotulo,
    quantidade,
    (quantidade * 20000 + total) // nullif(2 * total, 0) / 100 AS percentual
FROM (
    SELECT
        *,
        CASE WHEN secao = 'geral' THEN max(quantidade) OVER same ELSE sum(quantidade) OVER same END
            AS total
    FROM (
        SELECT 'geral' AS secao, 'total_laudos' AS rotulo, count(*) AS quantidade FROM run_outcomes
        UNION ALL
        SELECT 'geral', 'sucessos', count(*) FROM run_outcomes WHERE sucesso
        UNION ALL
        SELECT 'birads', birads, count(*) FROM run_outcomes WHERE sucesso GROUP BY birads
        UNION ALL
        SELECT 'acr', acr, count(*) FROM run_outcomes WHERE sucesso GROUP BY acr
        UNION ALL
        SELECT
            'achados',
            ['Sem achados', '1 achado', '2-3 achados', '2-3 achados', '4+ achados'][
                least(num_achados, 4) + 1] AS bucket,
            count(*)
        FROM run_outcomes WHERE sucesso GROUP BY bucket
        UNION ALL
        SELECT 'erros', erro, count(*) FROM run_outcomes WHERE NOT sucesso GROUP BY erro
    )
    WINDOW same AS (PARTITION BY secao)
)
