-- uses: host_concentration
SELECT * FROM host_concentration WHERE host_rank <= 50
