-- uses: typed_media
SELECT * FROM typed_media
