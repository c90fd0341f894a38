SELECT * FROM traces
WHERE success AND value > 0 AND tx_success AND "type" NOT IN ('delegatecall', 'staticcall', 'callcode')
