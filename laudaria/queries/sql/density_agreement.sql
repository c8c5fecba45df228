SELECT
    modelo_llm,
    count(*) AS pares,
    count(*) FILTER (acr = acr_medico) / pares AS acuracia,
    count(*) FILTER (acr IN ('C', 'D') AND acr_medico IN ('C', 'D'))
        / nullif(count(*) FILTER (acr_medico IN ('C', 'D')), 0) AS sensibilidade_densas
FROM lifted_results
JOIN (
    SELECT *
    FROM doctor_reviews
    WHERE acr_medico IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cd_atendimento ORDER BY dt_revisao DESC, id_revisao DESC) = 1
) USING (cd_atendimento)
WHERE processamento_sucesso
GROUP BY modelo_llm
