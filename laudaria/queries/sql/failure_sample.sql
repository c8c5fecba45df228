SELECT cd_atendimento, erro_processamento, ds_laudo_medico
FROM processed_reports
WHERE NOT processamento_sucesso
ORDER BY ALL
LIMIT 10
