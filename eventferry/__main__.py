from eventferry.cli import main

main()
