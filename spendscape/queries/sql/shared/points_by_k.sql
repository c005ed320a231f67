-- uses: nearest_centers
-- named: labelled_points
SELECT row_id, pc1, pc2, k AS model, segment FROM nearest_centers
