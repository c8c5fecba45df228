SELECT birads, acr, count(*) AS quantidade, count(*) FILTER (num_achados > 0) AS com_achados
FROM run_outcomes
WHERE sucesso
GROUP BY ALL
