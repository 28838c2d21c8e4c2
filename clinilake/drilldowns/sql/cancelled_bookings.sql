SELECT * FROM appointment WHERE status = 'Cancelado'
