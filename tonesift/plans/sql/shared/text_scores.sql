-- Every model's answer to each non-empty text.
-- uses: text_tokens
WITH framed AS (
    SELECT text_no, unnest([(SELECT token_id FROM subword_vocab WHERE piece = '<s>')] || token_ids[:254]
                            || [(SELECT token_id FROM subword_vocab WHERE piece = '</s>')]) AS token_id
    FROM text_tokens
), means AS (
    SELECT text_no, model_name, axis, avg(part::DOUBLE) AS mean
    FROM (
        SELECT text_no, model_name, unnest(embedding) AS part, generate_subscripts(embedding, 1) AS axis
        FROM framed JOIN model_embeddings USING (token_id)
    )
    GROUP BY ALL
), hidden_layer AS (
    SELECT *, list_transform(dense_weights, lambda weights, i:
               tanh(list_dot_product(weights::DOUBLE[], pooled) + dense_bias[i]::DOUBLE)) AS hidden
    FROM (SELECT text_no, model_name, list(mean ORDER BY axis) AS pooled FROM means GROUP BY ALL)
    JOIN model_heads USING (model_name)
)
SELECT text, model_name, len(token_ids) > 254 AS truncated,
       list_dot_product(out_weights[1]::DOUBLE[], hidden) + out_bias[1]::DOUBLE AS logit0,
       list_dot_product(out_weights[2]::DOUBLE[], hidden) + out_bias[2]::DOUBLE AS logit1,
       1 / (1 + exp(logit1 - logit0)) AS p0, 1 / (1 + exp(logit0 - logit1)) AS p1,
       (p1 > 0.3)::INT AS prediction
FROM hidden_layer JOIN text_tokens USING (text_no)
