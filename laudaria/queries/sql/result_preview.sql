SELECT cd_atendimento, birads, acr, num_achados, processamento_sucesso
FROM lifted_results
ORDER BY cd_atendimento, dt_processamento, processamento_sucesso, birads, acr, num_achados
LIMIT 10
