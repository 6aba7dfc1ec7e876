-- Children of over-full probes: 36 part characters at band level, 46 kana at character level.
WITH chars(c) AS (
  -- part-number facets: A to Z, then 0 to 9
  VALUES ('A'), ('B'), ('C'), ('D'), ('E'), ('F'), ('G'), ('H'), ('I'), ('J'), ('K'), ('L'), ('M'), ('N'), ('O'), ('P'), ('Q'), ('R'), ('S'), ('T'), ('U'), ('V'), ('W'), ('X'), ('Y'), ('Z'), ('0'), ('1'), ('2'), ('3'), ('4'), ('5'), ('6'), ('7'), ('8'), ('9')
), kana(k) AS (
  -- kana facets: あ to ん without small or voiced forms, nor ゐ and ゑ
  VALUES ('あ'), ('い'), ('う'), ('え'), ('お'), ('か'), ('き'), ('く'), ('け'), ('こ'), ('さ'), ('し'), ('す'), ('せ'), ('そ'), ('た'), ('ち'), ('つ'), ('て'), ('と'), ('な'), ('に'), ('ぬ'), ('ね'), ('の'), ('は'), ('ひ'), ('ふ'), ('へ'), ('ほ'), ('ま'), ('み'), ('む'), ('め'), ('も'), ('や'), ('ゆ'), ('よ'), ('ら'), ('り'), ('る'), ('れ'), ('ろ'), ('わ'), ('を'), ('ん')
), t AS (SELECT * FROM search_outcomes WHERE outcome = 'too_many')
SELECT probe_id, maker, lo, hi, c AS part_char, kana FROM t, chars WHERE lo IS NOT NULL AND part_char IS NULL
UNION ALL
SELECT probe_id, maker, lo, hi, part_char, k AS kana FROM t, kana WHERE part_char IS NOT NULL AND kana IS NULL
