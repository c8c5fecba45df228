-- Each report with the outcome of its visit's first call to the default model.
SELECT
    report.cd_atendimento,
    report.dt_recebimento,
    coalesce(answer.sucesso, false) AS sucesso,
    CASE
        WHEN report.blank THEN 'Laudo vazio'
        WHEN answer.id_chamada IS NULL THEN 'LookupError: sem resposta'
        ELSE answer.erro
    END AS erro,
    answer.tempo_s,
    answer.birads,
    answer.acr,
    answer.num_achados
FROM waiting_reports AS report
LEFT JOIN first_answers AS answer
    ON answer.cd_atendimento = report.cd_atendimento AND NOT report.blank
