WITH pays AS (
    SELECT DISTINCT payer, payee
    FROM (SELECT unnest(inputs) AS payer, outputs FROM chain_tx), unnest(outputs) AS o(payee) WHERE payer <> payee
),
circles AS (
    SELECT a.payer AS a, b.payer AS b, c.payer AS c
    FROM pays a JOIN pays b ON a.payee = b.payer JOIN pays c ON b.payee = c.payer AND c.payee = a.payer
    WHERE a.payer < b.payer AND a.payer < c.payer
)
SELECT address, count(*) AS triangles FROM circles, unnest([a, b, c]) AS m(address) GROUP BY address
