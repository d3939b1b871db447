SELECT image_id::VARCHAR AS request_key, base64(pixels) AS b64 FROM photos WHERE pixels IS NOT NULL
