SELECT
    cd_atendimento,
    coalesce(attempt, 0)::INTEGER AS tentativas,
    coalesce(sucesso, false) AS sucesso,
    modelo,
    CASE WHEN attempt IS NULL THEN 'LookupError: sem resposta' ELSE erro END AS erro,
    birads
FROM (SELECT DISTINCT cd_atendimento FROM waiting_reports WHERE NOT blank)
LEFT JOIN (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY cd_atendimento ORDER BY prioridade, dt_chamada, id_chamada) AS attempt
    FROM judged_calls
    JOIN model_endpoints USING (modelo)
) AS made USING (cd_atendimento)
QUALIFY row_number() OVER (
    PARTITION BY cd_atendimento
    ORDER BY made.sucesso DESC, CASE WHEN made.sucesso THEN attempt ELSE -attempt END) = 1
