SELECT cd_atendimento, ds_laudo_medico, dt_recebimento
FROM waiting_reports
QUALIFY row_number() OVER (
    PARTITION BY cd_atendimento
    ORDER BY blank, dt_recebimento DESC, ds_laudo_medico DESC NULLS LAST) = 1
