SELECT
    cd_atendimento, dt_processamento, processamento_sucesso, modelo_llm, erro_processamento, birads,
    num_achados
FROM lifted_results
WHERE processamento_sucesso
UNION ALL
SELECT
    failure.cd_atendimento,
    TIMESTAMPTZ '2025-07-01 06:00:00+00',
    coalesce(sucesso, false),
    'modelo-grande',
    CASE
        WHEN blank THEN 'Laudo vazio'
        WHEN id_chamada IS NULL THEN 'LookupError: sem resposta'
        ELSE erro
    END,
    birads,
    num_achados
FROM (
    SELECT *, regexp_full_match(coalesce(ds_laudo_medico, ''), '[\pZ\t-\r\x{85}]*') AS blank
    FROM processed_reports
    WHERE NOT processamento_sucesso
) AS failure
LEFT JOIN first_answers AS answer ON answer.cd_atendimento = failure.cd_atendimento AND NOT blank
