SELECT email, fsname, lsname FROM customers WHERE phone IS NULL
