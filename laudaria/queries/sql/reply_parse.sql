SELECT
    id_chamada, cd_atendimento, sucesso, CASE WHEN sucesso THEN span END AS laudo_estruturado, erro
FROM judged_calls
