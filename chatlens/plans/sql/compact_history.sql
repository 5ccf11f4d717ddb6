{{history}}
