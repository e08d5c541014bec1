-- Bit offset (seed 61, 2^29 bits) of every distinct user.
SELECT user_id,
       list_reduce(string_split(user_id::VARCHAR, ''), lambda h, c: (h * 61 + ascii(c)) % 536870912, 0::BIGINT) AS "offset"
FROM (SELECT DISTINCT user_id FROM user_behavior)
