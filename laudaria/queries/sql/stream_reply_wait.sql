SELECT
    arrival.cd_atendimento,
    dt_recebimento,
    count(DISTINCT id_chamada) AS chamadas,
    (epoch_us(min(dt_chamada)) - epoch_us(dt_recebimento)) / 1000000 AS espera_s
FROM waiting_reports AS arrival
LEFT JOIN model_replies AS logged
    ON logged.cd_atendimento = arrival.cd_atendimento
    AND dt_chamada BETWEEN dt_recebimento AND dt_recebimento + INTERVAL 1 HOUR
WHERE NOT blank
GROUP BY arrival.cd_atendimento, dt_recebimento
