SELECT evt_tx_hash, evt_index, evt_block_time,
       to_timestamp((epoch_us(evt_block_time) - (((epoch_us(evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) - INTERVAL 168 HOUR AS week_start, to_timestamp((epoch_us(evt_block_time) - (((epoch_us(evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end
FROM token_transfers
