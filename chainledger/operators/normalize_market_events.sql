SELECT evt_kind, evt_tx_hash, evt_block_time AS block_time, CAST(_amount AS DOUBLE) / 1e18 AS amount, _seller AS seller,
       CASE WHEN evt_kind IN ('bazaar_sold', 'market_sold', 'legacy_sold') THEN _buyer
            WHEN evt_kind IN ('bazaar_auction_settled', 'market_accept_bid', 'auction_house_settled') THEN _bidder END AS buyer,
       CASE WHEN evt_kind IN ('bazaar_sold', 'market_sold', 'market_accept_bid') THEN "_originContract"
            WHEN evt_kind IN ('bazaar_auction_settled', 'auction_house_settled') THEN "_contractAddress"
            WHEN evt_kind = 'legacy_sold' THEN contract_address END AS nft_contract_address,
       "_tokenId" AS token_id, NULL::DOUBLE AS royalty_percent
FROM market_events
