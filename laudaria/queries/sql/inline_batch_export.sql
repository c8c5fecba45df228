SELECT
    cd_atendimento, sucesso, CASE WHEN sucesso THEN cd_atendimento END AS id_documento, birads, acr,
    num_achados, CASE WHEN sucesso THEN tempo_s END AS tempo_s, erro
FROM run_outcomes
