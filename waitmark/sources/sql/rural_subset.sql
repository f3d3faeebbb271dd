SELECT fact_wait_times.* FROM fact_wait_times JOIN dim_hospitals USING (hospital_id) WHERE urban_rural = 'Rural'
