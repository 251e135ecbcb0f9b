('0x' || md5(entity || '|' || year)[:8])::BIGINT
