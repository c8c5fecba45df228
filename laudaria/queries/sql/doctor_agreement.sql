SELECT
    modelo_llm,
    count(*) AS pares,
    count(*) FILTER (birads = birads_medico) / pares AS acuracia,
    (acuracia - sum(same_label) / pares ** 2) / nullif(1 - sum(same_label) / pares ** 2, 0) AS kappa,
    count(*) FILTER (birads IN ('4', '5') AND birads_medico IN ('4', '5'))
        / nullif(count(*) FILTER (birads_medico IN ('4', '5')), 0) AS sensibilidade
FROM (
    SELECT
        *,
        (
            SELECT count(*)
            FROM labelled_results AS other
            WHERE other.modelo_llm IS NOT DISTINCT FROM pair.modelo_llm
                AND other.birads_medico = pair.birads
        ) AS same_label
    FROM labelled_results AS pair
)
GROUP BY modelo_llm
