SELECT cd_atendimento, ds_laudo_medico
FROM processed_reports
WHERE NOT processamento_sucesso
    AND dt_processamento >= TIMESTAMPTZ '2025-03-14 00:00:00+00'
    AND dt_processamento < TIMESTAMPTZ '2025-03-15 00:00:00+00'
