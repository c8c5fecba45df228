SELECT
    cd_atendimento, dt_processamento, processamento_sucesso, modelo_llm, erro_processamento,
    tempo_processamento_s, birads
FROM lifted_results
UNION ALL
SELECT
    cd_atendimento, TIMESTAMPTZ '2025-07-15 00:00:00+00', sucesso, 'modelo-grande', erro, tempo_s,
    birads
FROM run_outcomes
