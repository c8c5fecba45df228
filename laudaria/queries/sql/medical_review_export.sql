SELECT *
FROM (
    SELECT
        cd_atendimento,
        count(*) FILTER (birads IN ('4', '5')) > 0 AS suspeito,
        bool_or(NOT processamento_sucesso) AS com_erro,
        cd_atendimento IN (
            SELECT cd_atendimento
            FROM processed_reports
            WHERE processamento_sucesso
            GROUP BY cd_atendimento
            ORDER BY md5('42' || cd_atendimento), cd_atendimento
            LIMIT 50
        ) AS amostra,
        count(*) AS linhas
    FROM lifted_results
    GROUP BY cd_atendimento
)
WHERE suspeito OR com_erro OR amostra
