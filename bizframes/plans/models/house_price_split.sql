SELECT id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) < 858993460 THEN 'test' ELSE 'train' END AS split FROM houses
