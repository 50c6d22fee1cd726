-- The rows of the comment topic, repeated ones included.
-- uses: archive
SELECT * FROM archive WHERE topic = 'incoming-order'
