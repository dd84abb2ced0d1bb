SELECT * FROM car_details ANTI JOIN assigns USING (plate)
