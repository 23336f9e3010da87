-- uses: parsed_posts
WITH messages AS (
    SELECT post_id, if(json_type(doc, '$.data') = 'OBJECT', doc -> '$.data', doc -> '$.body.data') AS chat,
           if(len(json_keys(chat, '$.contextInfo')) > 0, chat ->> '$.contextInfo.mentionedJid[*]',
              chat ->> '$.message.extendedTextMessage.contextInfo.mentionedJid[*]') AS mentions,
           lower(coalesce(nullif(chat ->> '$.message.conversation', ''),
                          chat ->> '$.message.extendedTextMessage.text', '')) AS text
    FROM parsed_posts WHERE route = 'chat'
)
SELECT post_id,
       CASE WHEN text LIKE '%hoje%' THEN 'today' WHEN text LIKE '%ontem%' THEN 'yesterday'
            WHEN text LIKE '%semana passada%' THEN 'last_week' WHEN text LIKE '%semana%' THEN 'this_week'
            WHEN regexp_matches(text, 'm[êe]s passado') THEN 'last_month' ELSE 'this_month' END AS period,
       CASE WHEN regexp_matches(text, 'sumido|resgate') THEN 'winback' WHEN text LIKE '%meta%' THEN 'goal'
            WHEN text LIKE '%ticket%' THEN 'ticket' WHEN text LIKE '%cancel%' THEN 'cancellations'
            WHEN regexp_matches(text, 'fatur|vendeu|venda|quanto fez|receita') THEN 'revenue'
            WHEN text LIKE '%pedido%' THEN 'orders'
            WHEN regexp_matches(text, 'estoque|insumo|posição') THEN 'stock' ELSE 'help' END AS intent
FROM messages
WHERE (chat ->> '$.key.remoteJid') = 'ops@chat.example' AND (chat ->> '$.key.fromMe') IS DISTINCT FROM 'true'
  AND len(list_filter(mentions, lambda jid: regexp_matches(jid, '000100200|000777111'))) > 0
