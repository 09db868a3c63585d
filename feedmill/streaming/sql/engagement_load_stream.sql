-- uses: engagement_load
SELECT * FROM engagement_load
