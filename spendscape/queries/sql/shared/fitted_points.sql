-- uses: principal_axes
-- Each row's scaled, uncentred features projected on the principal axes.
SELECT row_id, sum(scaled * load_1) AS pc1, sum(scaled * load_2) AS pc2
FROM scaled_values JOIN principal_axes USING (feature)
GROUP BY row_id
