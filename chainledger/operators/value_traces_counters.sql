SELECT * FROM traces WHERE success AND value > 0 AND "type" NOT IN ('delegatecall', 'staticcall')
