SELECT
    ds_laudo_medico,
    modelo_llm,
    count(*) AS linhas,
    count(DISTINCT cd_atendimento) AS atendimentos,
    count(DISTINCT birads) AS categorias,
    first(birads ORDER BY votes DESC, birads) AS birads_comum,
    max(votes) / count(*) AS concordancia
FROM (
    SELECT *, count(birads) OVER (PARTITION BY ds_laudo_medico, modelo_llm, birads) AS votes
    FROM lifted_results
    WHERE processamento_sucesso AND ds_laudo_medico IS NOT NULL
)
GROUP BY ds_laudo_medico, modelo_llm
HAVING atendimentos > 1
