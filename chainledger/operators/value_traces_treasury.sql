SELECT * FROM traces WHERE success AND value > 0 AND (call_type IS NULL OR call_type NOT IN ('delegatecall', 'staticcall'))
  AND blockchain = 'ethereum'
