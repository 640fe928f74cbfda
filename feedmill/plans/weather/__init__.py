"""Jobs that process daily weather readings. Lines start with `station,yyyyMMdd,kind,value`."""
