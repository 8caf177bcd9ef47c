WITH counted AS (
    SELECT 'movement' AS basis, ano, secao, hire FROM current_rows
    UNION ALL
    SELECT 'dimension', ano, kept.secao, hire FROM current_rows LEFT JOIN kept_occupations AS kept USING (ocupacao_id))
SELECT basis, ano, secao,
    sum(hire)::BIGINT AS admissoes, sum(1 - hire)::BIGINT AS desligamentos, sum(2 * hire - 1)::BIGINT AS saldo
FROM (SELECT basis, ano, sheet_label(secao) AS secao, hire FROM counted)
GROUP BY ALL
