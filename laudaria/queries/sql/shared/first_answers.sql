-- Each visit's first call to the default model.
SELECT *
FROM judged_calls
WHERE modelo = 'modelo-grande'
QUALIFY row_number() OVER (PARTITION BY cd_atendimento ORDER BY dt_chamada, id_chamada) = 1
