SELECT cd_atendimento, dt_processamento, laudo_estruturado
FROM processed_reports
WHERE cd_atendimento = '000000000042'
