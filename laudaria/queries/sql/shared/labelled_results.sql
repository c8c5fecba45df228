-- The successful results paired with the category of their visit's latest review that has one.
SELECT result.*, review.birads_medico
FROM lifted_results AS result
JOIN (
    SELECT *
    FROM doctor_reviews
    WHERE birads_medico IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cd_atendimento ORDER BY dt_revisao DESC, id_revisao DESC) = 1
) AS review USING (cd_atendimento)
WHERE processamento_sucesso
