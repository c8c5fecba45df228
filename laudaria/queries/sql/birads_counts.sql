SELECT birads, count(*) AS quantidade
FROM lifted_results
WHERE processamento_sucesso
GROUP BY birads
