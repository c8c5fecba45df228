SELECT
    cd_atendimento,
    count(*) AS linhas,
    count(*) FILTER (blank) AS vazios,
    count(DISTINCT ds_laudo_medico) FILTER (NOT blank) AS textos,
    textos > 1 AS conflito
FROM waiting_reports
GROUP BY cd_atendimento
HAVING linhas > 1 OR vazios > 0
