-- Every word with its tag from the lexicon, or the default.
-- uses: lyric_tokens
SELECT t.*, coalesce(l.pos_tag, 'NN') AS pos_tag, l.pos_tag IS NOT NULL AS in_lexicon
FROM lyric_tokens t LEFT JOIN pos_lexicon l USING (token)
WHERE token <> ''
