SELECT DISTINCT cd_atendimento, birads
FROM lifted_results
WHERE birads IN ('4', '5')
