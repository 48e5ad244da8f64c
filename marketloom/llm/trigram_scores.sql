WITH worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN_]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), grams AS (
    SELECT *, lag(word) OVER along AS previous, lag(word, 2) OVER along AS earlier
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS words,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS unigrams,
           count(previous) OVER (PARTITION BY word, previous)
               - count(previous) OVER (PARTITION BY word, previous, doc_id) AS bigrams,
           count(earlier) OVER (PARTITION BY word, previous, earlier)
               - count(earlier) OVER (PARTITION BY word, previous, earlier, doc_id) AS trigrams
    FROM grams
), scored AS (
    SELECT doc_id, unigrams,
           CASE WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER along
                WHEN bigrams > 0 THEN pow(0.4, least(place, 3) - 2) * bigrams / lag(unigrams) OVER along
                WHEN unigrams > 0 THEN pow(0.4, least(place, 3) - 1) * unigrams / words
                ELSE pow(0.4, least(place, 3)) / greatest(words, 1) END AS score
    FROM elsewhere WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(scored.score) AS n_words, count(*) FILTER (unigrams = 0) AS n_unknown,
       coalesce(sum(log10(scored.score)), 0) AS log10_score, pow(10, -avg(log10(scored.score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
