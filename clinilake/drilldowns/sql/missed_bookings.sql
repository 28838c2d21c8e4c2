SELECT * FROM appointment WHERE upper(status) = 'AUSENTE'
