SELECT cd_atendimento, dt_processamento, confianca_media, confianca_minima
FROM lifted_results
