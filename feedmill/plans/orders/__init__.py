"""Jobs on order files, whose lines are `customer,item,amount`."""
