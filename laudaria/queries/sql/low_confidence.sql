SELECT cd_atendimento, dt_processamento, modelo_llm, birads, confianca_media, confianca_minima
FROM lifted_results
WHERE confianca_media < 0.7
