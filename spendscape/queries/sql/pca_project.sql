-- uses: holder_values fitted_points
SELECT cust_id, pc1, pc2 FROM usable_holders JOIN fitted_points USING (row_id)
