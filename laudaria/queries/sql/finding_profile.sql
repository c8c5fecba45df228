SELECT
    birads,
    tipo_achado,
    lateralidade,
    quadrante,
    count(*) AS achados,
    count(DISTINCT cd_atendimento) AS atendimentos,
    count(*) FILTER (evolucao IN ('novo', 'aumentou')) AS novos_ou_maiores,
    avg(maior_diametro_mm) AS diametro_medio_mm,
    max(maior_diametro_mm) AS diametro_maximo_mm
FROM stored_findings
GROUP BY ALL
