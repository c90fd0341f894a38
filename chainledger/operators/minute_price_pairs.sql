SELECT minute,
       max(CASE WHEN contract_address = from_hex('eeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee') THEN price END) AS eth_price,
       min(CASE WHEN contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') THEN price END) AS token_price,
       CASE WHEN min(CASE WHEN contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') THEN price END) <> 0
            THEN max(CASE WHEN contract_address = from_hex('eeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee') THEN price END)
                 / min(CASE WHEN contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') THEN price END) END AS eth_to_token
FROM prices
GROUP BY minute
HAVING bool_or(contract_address = from_hex('eeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee')) AND bool_or(contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a'))
ORDER BY minute
