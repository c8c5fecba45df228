SELECT
    cd_atendimento,
    md5('42' || cd_atendimento) AS sorteio,
    max(dt_processamento) AS dt_processamento
FROM processed_reports
WHERE processamento_sucesso
GROUP BY cd_atendimento
ORDER BY sorteio, cd_atendimento
LIMIT 50
