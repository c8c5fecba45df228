SELECT cd_atendimento, birads, acr, num_achados, confianca_media, laudo_estruturado
FROM lifted_results
WHERE birads IN ('4', '5')
    AND dt_processamento >= TIMESTAMPTZ '2025-03-14 00:00:00+00'
    AND dt_processamento < TIMESTAMPTZ '2025-03-15 00:00:00+00'
