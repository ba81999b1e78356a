"""DuckDB reference SQL for the corpus queries."""

from lodeworks.plans.inputs_sql import CORPUS_CTE

SENTENCE_TOKENS = f"WITH {CORPUS_CTE} SELECT sentence_id, tokens, len(tokens) AS n_tokens FROM sentences"

WORD_COUNTS = f"""WITH {CORPUS_CTE}
SELECT word, count(*) AS n, count(DISTINCT sentence) AS n_sentences,
    count(DISTINCT sentence) FILTER (word = opening) AS n_first
FROM (SELECT sentence, tokens[1] AS opening, unnest(tokens) AS word FROM sentences) GROUP BY word"""

ANCHORED_PAIR_COUNTS = f"""WITH {CORPUS_CTE}
SELECT pair, count(*) AS n
FROM (SELECT tokens[1] || ' ' || unnest(tokens[2:]) AS pair FROM sentences) GROUP BY pair"""

BIGRAM_COUNTS = (
    f"WITH {CORPUS_CTE} SELECT word || ' ' || next_word AS pair, n FROM bigrams"
)

NEXT_WORD_SUGGESTIONS = f"""WITH {CORPUS_CTE}
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word))::INT AS place, next_word, n,
    n / sum(n) OVER (PARTITION BY word) AS probability
FROM bigrams QUALIFY place <= 3"""

BIGRAM_COLLOCATIONS = f"""WITH {CORPUS_CTE}
SELECT word, next_word, n,
    log2(n * sum(n) OVER () / (sum(n) OVER (PARTITION BY word) * sum(n) OVER (PARTITION BY next_word))) AS pmi
FROM bigrams QUALIFY n >= 5"""

WORD_PAIR_MATRIX = f"""WITH {CORPUS_CTE},
vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY token) - 1 AS number
    FROM (SELECT DISTINCT unnest(tokens) AS token FROM sentences)
)
SELECT a.number AS i, b.number AS j, n AS v, word, next_word
FROM bigrams JOIN vocabulary a ON a.token = word JOIN vocabulary b ON b.token = next_word"""

WORD_CONTEXT_SIMILARITY = f"""WITH {CORPUS_CTE},
normed AS (SELECT *, sqrt(sum(n * n) OVER (PARTITION BY word)) AS norm FROM bigrams WHERE n >= 5),
pairs AS (
    SELECT a.word, b.word AS other_word, sum(a.n * b.n) / (a.norm * b.norm) AS cosine
    FROM normed a JOIN normed b ON a.next_word = b.next_word AND a.word <> b.word
    GROUP BY a.word, b.word, a.norm, b.norm
)
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY round(cosine, 9) DESC, other_word))::INT AS place,
    other_word, cosine
FROM pairs QUALIFY place <= 5"""
